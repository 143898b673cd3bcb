"""The warehouse and its batch jobs: loading, star schema, user history, hourly refresh and maintenance."""

"""Product graph analytics based on browsing transitions and co-purchases."""

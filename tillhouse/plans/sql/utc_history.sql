SELECT * REPLACE (
    make_timestamp(epoch_us(updated_at)) AS updated_at,
    make_timestamp(epoch_us(valid_from)) AS valid_from,
    make_timestamp(epoch_us(valid_to)) AS valid_to
)
FROM user_history

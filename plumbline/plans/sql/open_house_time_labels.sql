SELECT
    provider, mlnumber,
    strftime(starts_at, '%Y-%m-%d %H:%M') AS start_minute,
    strftime(ends_at, '%Y-%m-%d %H:%M') AS end_minute,
    starts_at::DATE AS event_day, epoch_ms(starts_at::DATE::TIMESTAMP) AS day_epoch_ms, time_label
FROM mirror_events

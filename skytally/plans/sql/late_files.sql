SELECT doc_id, receiver_id, observed_at, file_time,
       CAST(floor((epoch_us(file_time) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS delay_seconds,
       CAST(timezone('Europe/Berlin', observed_at) AS DATE) AS date,
       CAST(timezone('Europe/Berlin', file_time) AS DATE) AS arrival_date
FROM docs
WHERE NOT clock_from_file AND file_time > observed_at + INTERVAL 10 MINUTE

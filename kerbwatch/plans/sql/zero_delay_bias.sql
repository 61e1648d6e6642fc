-- uses: stop_sightings
WITH kept AS (
    SELECT * FROM stop_sightings
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, stop_id, stop_sequence, service_date
        ORDER BY collected_at DESC, snapshot_id DESC, entity_pos DESC, stop_pos DESC) = 1
)
SELECT operator, count(*) AS observations, count(reported_delay_seconds) AS stored_delays,
    count(literal_delay) AS literal_delays, count(*) FILTER (literal_delay = 0) AS zero_delays,
    avg(reported_delay_seconds) AS stored_mean, avg(literal_delay) AS literal_mean
FROM kept GROUP BY operator

WITH filled AS (
    SELECT count(*) AS observations,
        count(COLUMNS(['direction_id', 'scheduled_arrival_secs', 'actual_arrival_secs',
                       'actual_departure_secs', 'reported_delay_seconds']))
    FROM trip_observations
)
SELECT column_name, observations, observations - present AS nulls,
    100 * (observations - present) / nullif(observations, 0) AS null_pct
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (observations)) INTO NAME column_name VALUE present)

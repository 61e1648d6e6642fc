SELECT *, reported_delay_seconds AS delay, isodow(service_date) <= 5 AS is_weekday,
    hour(timezone('Europe/Dublin', first_seen_at))::INT AS local_hour,
    CASE WHEN local_hour BETWEEN 7 AND 9 THEN 'morning'
         WHEN local_hour BETWEEN 16 AND 18 THEN 'evening' ELSE 'other' END AS period
FROM trip_observations

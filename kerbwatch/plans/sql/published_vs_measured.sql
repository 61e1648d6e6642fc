-- uses: load_kpis, kpis_by_operator
WITH phases AS (
    SELECT nrd_phase, operator, report_month,
        max(value_current) FILTER (metric = 'on_time_pct') AS published_on_time_pct,
        max(value_current) FILTER (metric = 'km_lost_pct') AS published_km_lost_pct
    FROM kpis_by_operator WHERE report_month = (SELECT max(report_month) FROM load_kpis) GROUP BY ALL
), measured AS (
    SELECT nrd_phase, count(DISTINCT trip_id) AS seen,
        avg(reported_delay_seconds) / 60 AS mean_delay_minutes,
        100 * avg((reported_delay_seconds BETWEEN -60 AND 359)::INT) AS measured_on_time_pct
    FROM phase_map JOIN trip_observations ON list_contains(spines, spine) GROUP BY nrd_phase
), flagged AS (
    SELECT nrd_phase, count(*) AS flags
    FROM phase_map JOIN ghost_bus_candidates ON list_contains(spines, spine) GROUP BY nrd_phase
)
SELECT phases.*, coalesce(seen, 0) AS trips, coalesce(flags, 0) AS ghosts, mean_delay_minutes,
    measured_on_time_pct, 100 * ghosts / seen AS ghost_pct
FROM phases LEFT JOIN measured USING (nrd_phase) LEFT JOIN flagged USING (nrd_phase)

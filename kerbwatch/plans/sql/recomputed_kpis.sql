-- uses: load_kpis
WITH cents AS (
    SELECT *, (100 * value_2019_baseline)::BIGINT AS whole,
        1000 * ((100 * value_current)::BIGINT - if(nrd_phase = 'Target', 0, whole)) AS part
    FROM load_kpis
), divided AS (
    SELECT *, abs(part) // nullif(abs(whole), 0) AS tenths,
        2 * (abs(part) % nullif(abs(whole), 0)) - abs(whole) AS over_half
    FROM cents
)
SELECT *, (
    sign(part) * sign(whole) * (tenths + (over_half > 0 OR over_half = 0 AND tenths % 2 = 1)::INT)
    * 0.1
)::DECIMAL(16, 1) AS computed_pct
FROM divided

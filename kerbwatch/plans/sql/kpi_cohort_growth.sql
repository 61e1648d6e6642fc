-- uses: recomputed_kpis
SELECT report_date, report_month,
    max(computed_pct) FILTER (nrd_phase = 'Combined') AS redesigned_pct,
    max(computed_pct) FILTER (nrd_phase = 'Unchanged') AS unchanged_pct,
    (redesigned_pct - unchanged_pct)::DECIMAL(16, 1) AS lead_points
FROM recomputed_kpis WHERE metric = 'boardings_m' AND nrd_phase IN ('Combined', 'Unchanged')
GROUP BY report_date, report_month

-- uses: recomputed_kpis
SELECT report_date, nrd_phase, metric, if(nrd_phase = 'Target', 'target', 'change') AS formula,
    pct_change AS published_pct, computed_pct, pct_change IS NOT DISTINCT FROM computed_pct AS agrees
FROM recomputed_kpis

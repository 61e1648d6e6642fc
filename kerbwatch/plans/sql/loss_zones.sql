-- uses: stop_losses, located_stops
WITH RECURSIVE hot AS (
    SELECT * FROM stop_losses JOIN located_stops USING (stop_id)
    WHERE lost_runs > 0 AND lost_runs * (SELECT sum(runs) FROM stop_losses)
        >= 2 * runs * (SELECT sum(lost_runs) FROM stop_losses)
), links AS (
    SELECT a.stop_id, b.stop_id AS neighbour FROM hot a JOIN hot b
    ON 12742000 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 600
), chains AS (
    SELECT stop_id, stop_id AS reached FROM hot
    UNION
    SELECT c.stop_id, neighbour FROM chains c JOIN links l ON l.stop_id = reached
), zoned AS (
    SELECT stop_id, lost_runs, min(reached) AS zone_id FROM chains JOIN hot USING (stop_id) GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY zone_id) AS zone_stops,
    sum(lost_runs) OVER (PARTITION BY zone_id)::BIGINT AS zone_lost_runs
FROM zoned

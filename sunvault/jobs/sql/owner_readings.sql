-- Readings of the main owner's systems, each reading once.
SELECT r.ss_id, r.date, r.generation_wh, r.period_mins, r.fetched_at
FROM pv_readings r
WHERE r.ss_id IN (SELECT ss_id FROM pv_systems WHERE owner_name = 'Passiv')

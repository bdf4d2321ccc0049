-- Systems whose owner label is exactly the main owner.
SELECT ss_id, owner_name, latitude_rounded, longitude_rounded, kwp, orientation, tilt
FROM pv_systems
WHERE owner_name = 'Passiv'

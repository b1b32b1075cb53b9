-- Critical (station, weekday, hour) groups with the station's coordinates.
-- Views: readings (station_id, ts, used_slots, free_slots) and stations (id, longitude,
-- latitude, ...). Function: full_status(free_slots) is 1 for a full reading, else 0.
-- Parameter: :threshold. Weekday and hour are taken in UTC.
WITH criticals AS (
  SELECT station_id AS station,
         element_at(array('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'),
                    CAST(pmod(floor(unix_seconds(ts) / 86400) + 3, 7) AS INT) + 1) AS dayofweek,
         CAST(pmod(floor(unix_seconds(ts) / 3600), 24) AS INT) AS hour,
         avg(full_status(free_slots)) AS criticality
  FROM readings
  WHERE used_slots IS NOT NULL AND free_slots IS NOT NULL
    AND (free_slots <> 0 OR used_slots <> 0)
  GROUP BY 1, 2, 3
  HAVING avg(full_status(free_slots)) > :threshold
)
SELECT c.station, c.dayofweek, c.hour, s.longitude, s.latitude, c.criticality
FROM criticals c, stations s
WHERE c.station = s.id
ORDER BY c.criticality DESC, c.station, c.dayofweek, c.hour

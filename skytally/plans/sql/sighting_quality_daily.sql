SELECT date, count(*) AS sightings, count(*) FILTER (WHERE altitude_gap) AS altitude_gaps,
       count(*) FILTER (WHERE distance_gap) AS distance_gaps, count(*) FILTER (WHERE ever_on_ground) AS on_ground,
       count(*) FILTER (WHERE airline IS NULL) AS no_airline,
       count(*) FILTER (WHERE coalesce(aircraft_type, '') = '') AS no_type,
       count(*) FILTER (WHERE squawk IS NULL) AS no_squawk
FROM sightings GROUP BY date

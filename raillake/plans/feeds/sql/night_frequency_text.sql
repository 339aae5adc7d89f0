-- Trips and weekly frequency per description of running days.
SELECT service_id, count(*) AS nb_trips, frequency_per_week
FROM night_trip_records JOIN running_day_frequencies USING (service_id)
GROUP BY ALL

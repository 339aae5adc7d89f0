-- The cleaned trips that break no warehouse rule.
SELECT * FROM trips_clean ANTI JOIN constraint_violations USING (row_id)

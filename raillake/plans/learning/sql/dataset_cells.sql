-- Every cell of the modelling table as text, beside its row's target.
SELECT target, column_name, text
FROM (SELECT frequence_semaine AS target, COLUMNS(*)::VARCHAR FROM frequency_dataset)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (target))))

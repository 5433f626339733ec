-- Label and integer fields of every stored line as 32-bit integers.
WITH t AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts FROM log_lines)
SELECT file_name, delivered_at, line_no, CASE WHEN regexp_full_match(trim(parts[1], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[1], ' ') AS INTEGER) END AS Label, CASE WHEN regexp_full_match(trim(parts[2], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[2], ' ') AS INTEGER) END AS I0, CASE WHEN regexp_full_match(trim(parts[3], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[3], ' ') AS INTEGER) END AS I1, CASE WHEN regexp_full_match(trim(parts[4], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[4], ' ') AS INTEGER) END AS I2, CASE WHEN regexp_full_match(trim(parts[5], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[5], ' ') AS INTEGER) END AS I3, CASE WHEN regexp_full_match(trim(parts[6], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[6], ' ') AS INTEGER) END AS I4, CASE WHEN regexp_full_match(trim(parts[7], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[7], ' ') AS INTEGER) END AS I5, CASE WHEN regexp_full_match(trim(parts[8], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[8], ' ') AS INTEGER) END AS I6, CASE WHEN regexp_full_match(trim(parts[9], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[9], ' ') AS INTEGER) END AS I7, CASE WHEN regexp_full_match(trim(parts[10], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[10], ' ') AS INTEGER) END AS I8, CASE WHEN regexp_full_match(trim(parts[11], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[11], ' ') AS INTEGER) END AS I9, CASE WHEN regexp_full_match(trim(parts[12], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[12], ' ') AS INTEGER) END AS I10, CASE WHEN regexp_full_match(trim(parts[13], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[13], ' ') AS INTEGER) END AS I11, CASE WHEN regexp_full_match(trim(parts[14], ' '), '-?[0-9]+') THEN TRY_CAST(trim(parts[14], ' ') AS INTEGER) END AS I12 FROM t

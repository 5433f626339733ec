-- Every stored line as named string fields.
WITH t AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts FROM log_lines)
SELECT file_name, delivered_at, line_no, nullif(parts[1], '') AS Label, nullif(parts[2], '') AS I0, nullif(parts[3], '') AS I1, nullif(parts[4], '') AS I2, nullif(parts[5], '') AS I3, nullif(parts[6], '') AS I4, nullif(parts[7], '') AS I5, nullif(parts[8], '') AS I6, nullif(parts[9], '') AS I7, nullif(parts[10], '') AS I8, nullif(parts[11], '') AS I9, nullif(parts[12], '') AS I10, nullif(parts[13], '') AS I11, nullif(parts[14], '') AS I12, nullif(parts[15], '') AS C0, nullif(parts[16], '') AS C1, nullif(parts[17], '') AS C2, nullif(parts[18], '') AS C3, nullif(parts[19], '') AS C4, nullif(parts[20], '') AS C5, nullif(parts[21], '') AS C6, nullif(parts[22], '') AS C7, nullif(parts[23], '') AS C8, nullif(parts[24], '') AS C9, nullif(parts[25], '') AS C10, nullif(parts[26], '') AS C11, nullif(parts[27], '') AS C12, nullif(parts[28], '') AS C13, nullif(parts[29], '') AS C14, nullif(parts[30], '') AS C15, nullif(parts[31], '') AS C16, nullif(parts[32], '') AS C17, nullif(parts[33], '') AS C18, nullif(parts[34], '') AS C19, nullif(parts[35], '') AS C20, nullif(parts[36], '') AS C21, nullif(parts[37], '') AS C22, nullif(parts[38], '') AS C23, nullif(parts[39], '') AS C24, nullif(parts[40], '') AS C25 FROM t

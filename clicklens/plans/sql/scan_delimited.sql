-- Every stored line as 40 positional fields.
WITH t AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts FROM log_lines)
SELECT file_name, delivered_at, line_no, nullif(parts[1], '') AS f0, nullif(parts[2], '') AS f1, nullif(parts[3], '') AS f2, nullif(parts[4], '') AS f3, nullif(parts[5], '') AS f4, nullif(parts[6], '') AS f5, nullif(parts[7], '') AS f6, nullif(parts[8], '') AS f7, nullif(parts[9], '') AS f8, nullif(parts[10], '') AS f9, nullif(parts[11], '') AS f10, nullif(parts[12], '') AS f11, nullif(parts[13], '') AS f12, nullif(parts[14], '') AS f13, nullif(parts[15], '') AS f14, nullif(parts[16], '') AS f15, nullif(parts[17], '') AS f16, nullif(parts[18], '') AS f17, nullif(parts[19], '') AS f18, nullif(parts[20], '') AS f19, nullif(parts[21], '') AS f20, nullif(parts[22], '') AS f21, nullif(parts[23], '') AS f22, nullif(parts[24], '') AS f23, nullif(parts[25], '') AS f24, nullif(parts[26], '') AS f25, nullif(parts[27], '') AS f26, nullif(parts[28], '') AS f27, nullif(parts[29], '') AS f28, nullif(parts[30], '') AS f29, nullif(parts[31], '') AS f30, nullif(parts[32], '') AS f31, nullif(parts[33], '') AS f32, nullif(parts[34], '') AS f33, nullif(parts[35], '') AS f34, nullif(parts[36], '') AS f35, nullif(parts[37], '') AS f36, nullif(parts[38], '') AS f37, nullif(parts[39], '') AS f38, nullif(parts[40], '') AS f39 FROM t

-- Per data line, its fields without quotes, outer spaces and null words; null if the line has the wrong shape.
WITH lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1) AS raw
    FROM tracking_csv_lines WHERE line_text != '' AND NOT starts_with(line_text, 'tracking_id')
), unquoted AS (
    SELECT *, list_transform(raw, lambda field: trim(regexp_replace(trim(field, ' '), '(?s)^"(.*)"\z', '\1'),
        ' ')) AS bare
    FROM lines
)
SELECT line_no, file_name, if(
    len(raw) = 15 AND len(regexp_extract_all(line_text, '"')) % 2 = 0,
    list_transform(bare, lambda field: if(field IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, field)),
    NULL
) AS fields
FROM unquoted

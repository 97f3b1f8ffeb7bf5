-- Every distinct raw subject reference with its stored patient id and row count.
WITH refs AS (
  SELECT subject.reference AS raw FROM observation_resources
  UNION ALL SELECT subject.reference FROM medication_request_resources
  UNION ALL SELECT subject.reference FROM encounter_resources
), counted AS (
  SELECT raw, count(*) AS rows, replace(raw, 'Patient/', '') AS rest FROM refs WHERE raw IS NOT NULL GROUP BY raw
)
SELECT raw,
  CASE WHEN rest <> '' AND NOT starts_with(rest, 'http') THEN regexp_replace(rest, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS patient_id,
  rows
FROM counted

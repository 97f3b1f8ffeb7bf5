-- Per coded field and raw value (NULL included): the stored value and the row count.
WITH raw AS (
  SELECT 'gender' AS field, gender AS raw FROM patient_resources WHERE resourceType = 'Patient'
  UNION ALL SELECT 'medication_status', status FROM medication_request_resources WHERE resourceType = 'MedicationRequest'
  UNION ALL SELECT 'encounter_status', status FROM encounter_resources WHERE resourceType = 'Encounter'
  UNION ALL SELECT 'encounter_class', "class".code FROM encounter_resources WHERE resourceType = 'Encounter'
)
SELECT field, raw,
  CASE WHEN field IN ('gender', 'medication_status') THEN COALESCE(regexp_replace(lower(raw), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'unknown')
       ELSE COALESCE(NULLIF(raw, ''), 'unknown') END AS stored,
  count(*) AS rows
FROM raw GROUP BY field, raw

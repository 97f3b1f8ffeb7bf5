-- Encounter resources flattened to ten columns, one row per landed row.
SELECT
  record_seq,
  id AS encounter_id,
  CASE WHEN subject.reference <> '' THEN replace(subject.reference, 'Patient/', '') END AS patient_id,
  status,
  "class".code AS "class",
  "type"[1].coding[1].display AS "type",
  period.start AS "start",
  period."end" AS "end",
  participant[1].individual.display AS provider,
  reasonCode[1].coding[1].display AS reason,
  location[1].location.display AS location
FROM encounter_resources

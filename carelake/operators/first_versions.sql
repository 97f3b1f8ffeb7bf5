-- Per resource and non-NULL cleaned id: the earliest arrival and the number of copies.
SELECT 'patients' AS resource, NULLIF(id, '') AS record_id, min(record_seq) AS record_seq, count(*) AS copies
  FROM patient_resources WHERE resourceType = 'Patient' AND NULLIF(id, '') IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'observations', id, min(record_seq), count(*)
  FROM observation_resources WHERE resourceType = 'Observation' AND id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'medications', id, min(record_seq), count(*)
  FROM medication_request_resources WHERE resourceType = 'MedicationRequest' AND id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'encounters', id, min(record_seq), count(*)
  FROM encounter_resources WHERE resourceType = 'Encounter' AND id IS NOT NULL GROUP BY 2

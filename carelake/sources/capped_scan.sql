-- The first 100 landed rows of each resource table in arrival order.
(SELECT 'patients' AS resource, record_seq, id FROM patient_resources ORDER BY record_seq LIMIT 100)
UNION ALL (SELECT 'observations', record_seq, id FROM observation_resources ORDER BY record_seq LIMIT 100)
UNION ALL (SELECT 'medications', record_seq, id FROM medication_request_resources ORDER BY record_seq LIMIT 100)
UNION ALL (SELECT 'encounters', record_seq, id FROM encounter_resources ORDER BY record_seq LIMIT 100)

-- MedicationRequest resources flattened to eleven columns, one row per landed row.
SELECT
  record_seq,
  id AS medication_id,
  CASE WHEN subject.reference <> '' THEN replace(subject.reference, 'Patient/', '') END AS patient_id,
  status,
  intent,
  medicationCodeableConcept.coding[1].code AS medication_code,
  COALESCE(NULLIF(medicationCodeableConcept.coding[1].display, ''), medicationCodeableConcept.text) AS medication_name,
  authoredOn AS authored_on,
  dosageInstruction[1].doseAndRate[1].doseQuantity.value AS dose_value,
  dosageInstruction[1].doseAndRate[1].doseQuantity.unit AS dose_unit,
  dosageInstruction[1].route.text AS route,
  dosageInstruction[1].text AS frequency
FROM medication_request_resources

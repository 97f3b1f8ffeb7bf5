-- Patient resources flattened to the nine patient columns, one row per landed row.
SELECT
  record_seq,
  id AS patient_id,
  COALESCE(NULLIF(regexp_replace(array_to_string(list_concat(COALESCE(name[1].given, []), [name[1].family]), ' '), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'Unknown') AS full_name,
  COALESCE(gender, 'unknown') AS gender,
  birthDate AS birth_date,
  address[1].city AS city,
  address[1].state AS state,
  address[1].country AS country,
  maritalStatus.text AS marital_status,
  communication[1].language.text AS language
FROM patient_resources

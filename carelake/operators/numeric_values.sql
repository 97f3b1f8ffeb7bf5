-- Every distinct raw numeric text with the DOUBLE the store keeps, or NULL.
WITH raw AS (
  SELECT valueQuantity.value AS raw FROM observation_resources
  UNION SELECT referenceRange[1].low.value FROM observation_resources
  UNION SELECT referenceRange[1].high.value FROM observation_resources
  UNION SELECT dosageInstruction[1].doseAndRate[1].doseQuantity.value FROM medication_request_resources
)
SELECT raw, CASE WHEN regexp_full_match(regexp_replace(raw, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(raw, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS value FROM raw WHERE raw IS NOT NULL

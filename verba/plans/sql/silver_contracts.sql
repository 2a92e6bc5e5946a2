-- Contracts, first arrival per agency and number.
WITH x AS (SELECT 1), contr_files AS (
    SELECT * FROM contract_pages QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1
), contr_accepted AS (
    SELECT *, CAST(payload AS JSON) AS d, regexp_extract_all(payload, '"valorInicialCompra"\s*:\s*(-?[0-9][0-9.eE+\-]*|"(?:[^"\\]|\\.)*"|null|true|false|\{|\[)', 1) AS raw_val FROM contr_files
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
), contr_positions AS (
    SELECT *, unnest(range(CAST(json_array_length(d) AS BIGINT)))::INTEGER AS pos FROM contr_accepted
), contr_items AS (
    SELECT *, json_extract(d, '$[' || pos || ']') AS e FROM contr_positions
), contracts AS (
    SELECT req_codigo_orgao AS codigo_orgao, NULLIF(json_extract_string(e, '$.numero'), '') AS numero, NULLIF(json_extract_string(e, '$.objeto'), '') AS objeto,
        NULLIF(json_extract_string(e, '$.fornecedor.nome'), '') AS fornecedor, translate(NULLIF(json_extract_string(e, '$.fornecedor.cnpjFormatado'), ''), './-', '') AS cnpj_fornecedor,
        CASE WHEN regexp_full_match(NULLIF(NULLIF(json_extract_string(e, '$.dataAssinatura'), ''), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?') THEN TRY_CAST(substr(NULLIF(json_extract_string(e, '$.dataAssinatura'), ''), 1, 10) AS DATE) WHEN regexp_full_match(NULLIF(NULLIF(json_extract_string(e, '$.dataAssinatura'), ''), ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(NULLIF(json_extract_string(e, '$.dataAssinatura'), ''), '%d/%m/%Y') AS DATE) END AS data_contrato, CASE WHEN regexp_full_match(NULLIF(NULLIF(CASE WHEN len(raw_val) = json_array_length(d) AND regexp_full_match(raw_val[pos + 1], '-?[0-9][0-9.eE+\-]*') THEN raw_val[pos + 1] ELSE json_extract_string(e, '$.valorInicialCompra') END, ''), ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(NULLIF(CASE WHEN len(raw_val) = json_array_length(d) AND regexp_full_match(raw_val[pos + 1], '-?[0-9][0-9.eE+\-]*') THEN raw_val[pos + 1] ELSE json_extract_string(e, '$.valorInicialCompra') END, '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS valor
    FROM contr_items WHERE json_type(e) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY req_codigo_orgao, NULLIF(json_extract_string(e, '$.numero'), '') ORDER BY landed_at, batch_id, seq, pos) = 1
)
SELECT * FROM contracts

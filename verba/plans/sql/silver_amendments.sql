-- Amendments, first arrival per code, Brazilian amounts parsed.
WITH x AS (SELECT 1), amend_files AS (
    SELECT * FROM amendment_pages QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1
), amend_accepted AS (
    SELECT *, CAST(payload AS JSON) AS d FROM amend_files
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
), amend_positions AS (
    SELECT *, unnest(range(CAST(json_array_length(d) AS BIGINT)))::INTEGER AS pos FROM amend_accepted
), amend_items AS (
    SELECT *, json_extract(d, '$[' || pos || ']') AS e FROM amend_positions
), amendments AS (
    SELECT NULLIF(json_extract_string(e, '$.codigoEmenda'), '') AS codigo_emenda, CASE WHEN regexp_full_match(NULLIF(NULLIF(json_extract_string(e, '$.ano'), ''), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(json_extract_string(e, '$.ano'), '') AS INTEGER) END AS ano, NULLIF(json_extract_string(e, '$.tipoEmenda'), '') AS tipo_emenda,
        NULLIF(json_extract_string(e, '$.autor'), '') AS autor, NULLIF(json_extract_string(e, '$.nomeAutor'), '') AS nome_autor, NULLIF(json_extract_string(e, '$.numeroEmenda'), '') AS numero_emenda,
        NULLIF(json_extract_string(e, '$.localidadeDoGasto'), '') AS localidade_gasto, NULLIF(json_extract_string(e, '$.funcao'), '') AS funcao, NULLIF(json_extract_string(e, '$.subfuncao'), '') AS subfuncao,
        CASE WHEN regexp_full_match(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorEmpenhado'), ''), ''), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorEmpenhado'), ''), ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS valor_empenhado, CASE WHEN regexp_full_match(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorLiquidado'), ''), ''), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorLiquidado'), ''), ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS valor_liquidado,
        CASE WHEN regexp_full_match(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorPago'), ''), ''), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorPago'), ''), ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS valor_pago, CASE WHEN regexp_full_match(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorRestoInscrito'), ''), ''), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorRestoInscrito'), ''), ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS valor_resto_inscrito,
        CASE WHEN regexp_full_match(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorRestoCancelado'), ''), ''), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorRestoCancelado'), ''), ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS valor_resto_cancelado, CASE WHEN regexp_full_match(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorRestoPago'), ''), ''), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(replace(replace(NULLIF(NULLIF(json_extract_string(e, '$.valorRestoPago'), ''), ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS valor_resto_pago
    FROM amend_items WHERE json_type(e) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY NULLIF(json_extract_string(e, '$.codigoEmenda'), '') ORDER BY landed_at, batch_id, seq, pos) = 1
)
SELECT * FROM amendments

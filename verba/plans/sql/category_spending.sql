-- Spending per legislator and category with the category's share.
WITH files AS (
    SELECT * FROM ceap_pages QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1
), accepted AS (
    SELECT path, batch_id, seq, landed_at, req_deputado_id, json_extract(payload, '$.dados') AS d
    FROM files
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
               AND json_type(payload, '$.dados') = 'ARRAY' ELSE false END
), positions AS (
    SELECT *, unnest(range(CAST(json_array_length(d) AS BIGINT)))::INTEGER AS pos FROM accepted
), items AS (
    SELECT path, batch_id, seq, landed_at, req_deputado_id, pos, json_extract(d, '$[' || pos || ']') AS e
    FROM positions
), bronze AS (
    SELECT path, batch_id, seq, landed_at, pos,
        CASE WHEN json_type(e, '$.deputado_id') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract_string(e, '$.deputado_id') AS BIGINT) ELSE req_deputado_id END AS deputado_id,
        json_extract_string(e, '$.ano') AS ano,
        json_extract_string(e, '$.mes') AS mes,
        json_extract_string(e, '$.tipoDespesa') AS tipo_despesa,
        json_extract_string(e, '$.codDocumento') AS cod_documento,
        json_extract_string(e, '$.tipoDocumento') AS tipo_documento,
        json_extract_string(e, '$.codTipoDocumento') AS cod_tipo_documento,
        json_extract_string(e, '$.dataDocumento') AS data_documento,
        json_extract_string(e, '$.numDocumento') AS num_documento,
        json_extract_string(e, '$.valorDocumento') AS valor_documento,
        json_extract_string(e, '$.urlDocumento') AS url_documento,
        json_extract_string(e, '$.nomeFornecedor') AS nome_fornecedor,
        json_extract_string(e, '$.cnpjCpfFornecedor') AS cnpj_cpf_fornecedor,
        json_extract_string(e, '$.valorLiquido') AS valor_liquido,
        json_extract_string(e, '$.valorGlosa') AS valor_glosa,
        json_extract_string(e, '$.numRessarcimento') AS num_ressarcimento,
        json_extract_string(e, '$.codLote') AS cod_lote,
        json_extract_string(e, '$.parcela') AS parcela
    FROM items
), typed AS (
    SELECT landed_at, batch_id, seq, pos, deputado_id,
        CASE WHEN regexp_full_match(NULLIF(ano, ''), '-?[0-9]+') THEN TRY_CAST(ano AS INTEGER) END AS ano_referencia,
        CASE WHEN regexp_full_match(NULLIF(mes, ''), '-?[0-9]+') THEN TRY_CAST(mes AS INTEGER) END AS mes_referencia,
        NULLIF(tipo_despesa, '') AS tipo_despesa,
        NULLIF(cod_documento, '') AS cod_documento,
        NULLIF(tipo_documento, '') AS tipo_documento,
        CASE WHEN regexp_full_match(NULLIF(cod_tipo_documento, ''), '-?[0-9]+') THEN TRY_CAST(cod_tipo_documento AS INTEGER) END AS cod_tipo_documento,
        CASE WHEN regexp_full_match(NULLIF(data_documento, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?') THEN TRY_CAST(substr(data_documento, 1, 10) AS DATE) WHEN regexp_full_match(NULLIF(data_documento, ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data_documento, '%d/%m/%Y') AS DATE) END AS data_documento,
        NULLIF(num_documento, '') AS num_documento,
        CASE WHEN regexp_full_match(NULLIF(valor_documento, ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(valor_documento AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS valor_documento,
        NULLIF(url_documento, '') AS url_documento,
        NULLIF(nome_fornecedor, '') AS nome_fornecedor,
        translate(NULLIF(cnpj_cpf_fornecedor, ''), './-', '') AS cnpj_cpf_fornecedor,
        CASE WHEN regexp_full_match(NULLIF(valor_liquido, ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(valor_liquido AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS valor_liquido,
        CASE WHEN regexp_full_match(NULLIF(valor_glosa, ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(valor_glosa AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS valor_glosa,
        NULLIF(num_ressarcimento, '') AS num_ressarcimento,
        CASE WHEN regexp_full_match(NULLIF(cod_lote, ''), '-?[0-9]+') THEN TRY_CAST(cod_lote AS BIGINT) END AS cod_lote,
        CASE WHEN regexp_full_match(NULLIF(parcela, ''), '-?[0-9]+') THEN TRY_CAST(parcela AS INTEGER) END AS parcela
    FROM bronze
), silver AS (
    SELECT * EXCLUDE (landed_at, batch_id, seq, pos) FROM typed
    QUALIFY row_number() OVER (PARTITION BY cod_documento ORDER BY landed_at, batch_id, seq, pos) = 1
), per_cat AS (
    SELECT deputado_id, tipo_despesa, CAST(sum(valor_liquido) AS DECIMAL(18,2)) AS valor_total,
        CAST(count(*) AS BIGINT) AS qtd_notas
    FROM silver GROUP BY deputado_id, tipo_despesa
), with_total AS (
    SELECT *, sum(valor_total) OVER (PARTITION BY deputado_id) AS leg_total FROM per_cat
)
SELECT deputado_id, tipo_despesa, valor_total, qtd_notas,
    CAST(CASE WHEN leg_total <> 0 THEN CAST(sign(CAST(valor_total * 100 AS HUGEINT)) * sign(CAST(leg_total * 100 AS HUGEINT)) * ((2 * abs(CAST(valor_total * 100 AS HUGEINT)) * 10000 + abs(CAST(leg_total * 100 AS HUGEINT))) // (2 * abs(CAST(leg_total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(20,2))
        AS percentual
FROM with_total

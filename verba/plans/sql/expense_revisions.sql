-- Documents landed more than once with different net amounts.
WITH files AS (
    SELECT * FROM ceap_pages QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1
), accepted AS (
    SELECT path, batch_id, seq, landed_at, req_deputado_id, json_extract(payload, '$.dados') AS d,
        regexp_extract_all(payload, '"valorDocumento"\s*:\s*(-?[0-9][0-9.eE+\-]*|"(?:[^"\\]|\\.)*"|null|true|false|\{|\[)', 1) AS raw_doc,
        regexp_extract_all(payload, '"valorLiquido"\s*:\s*(-?[0-9][0-9.eE+\-]*|"(?:[^"\\]|\\.)*"|null|true|false|\{|\[)', 1) AS raw_liq,
        regexp_extract_all(payload, '"valorGlosa"\s*:\s*(-?[0-9][0-9.eE+\-]*|"(?:[^"\\]|\\.)*"|null|true|false|\{|\[)', 1) AS raw_glo
    FROM files
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
               AND json_type(payload, '$.dados') = 'ARRAY' ELSE false END
), positions AS (
    SELECT *, unnest(range(CAST(json_array_length(d) AS BIGINT)))::INTEGER AS pos FROM accepted
), items AS (
    SELECT path, batch_id, seq, landed_at, req_deputado_id, pos, json_extract(d, '$[' || pos || ']') AS e,
        CASE WHEN len(raw_doc) = json_array_length(d) THEN raw_doc[pos + 1] END AS raw_doc,
        CASE WHEN len(raw_liq) = json_array_length(d) THEN raw_liq[pos + 1] END AS raw_liq,
        CASE WHEN len(raw_glo) = json_array_length(d) THEN raw_glo[pos + 1] END AS raw_glo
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
        CASE WHEN regexp_full_match(raw_doc, '-?[0-9][0-9.eE+\-]*') THEN raw_doc ELSE json_extract_string(e, '$.valorDocumento') END AS valor_documento,
        json_extract_string(e, '$.urlDocumento') AS url_documento,
        json_extract_string(e, '$.nomeFornecedor') AS nome_fornecedor,
        json_extract_string(e, '$.cnpjCpfFornecedor') AS cnpj_cpf_fornecedor,
        CASE WHEN regexp_full_match(raw_liq, '-?[0-9][0-9.eE+\-]*') THEN raw_liq ELSE json_extract_string(e, '$.valorLiquido') END AS valor_liquido,
        CASE WHEN regexp_full_match(raw_glo, '-?[0-9][0-9.eE+\-]*') THEN raw_glo ELSE json_extract_string(e, '$.valorGlosa') END AS valor_glosa,
        json_extract_string(e, '$.numRessarcimento') AS num_ressarcimento,
        json_extract_string(e, '$.codLote') AS cod_lote,
        json_extract_string(e, '$.parcela') AS parcela
    FROM items
), coded AS (
    SELECT * FROM bronze WHERE cod_documento IS NOT NULL
), ranked AS (
    SELECT cod_documento, valor_liquido,
        row_number() OVER (PARTITION BY cod_documento ORDER BY landed_at, batch_id, seq, pos) AS first_rank,
        row_number() OVER (PARTITION BY cod_documento ORDER BY landed_at DESC, batch_id DESC, seq DESC, pos DESC)
            AS last_rank
    FROM coded
)
SELECT cod_documento, CAST(count(*) AS BIGINT) AS n_registros,
    CAST(count(DISTINCT coalesce('v' || valor_liquido, 'null')) AS BIGINT) AS n_versoes,
    max(CASE WHEN first_rank = 1 THEN valor_liquido END) AS valor_primeiro,
    max(CASE WHEN last_rank = 1 THEN valor_liquido END) AS valor_ultimo
FROM ranked GROUP BY cod_documento
HAVING count(DISTINCT coalesce('v' || valor_liquido, 'null')) >= 2

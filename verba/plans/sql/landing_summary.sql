-- Per feed and landing run: rows, files, restart copies, rejects and records.
WITH landed AS (
    SELECT 'roster_pages' AS tabela, path, batch_id, landed_at, payload, 'envelope' AS shape FROM roster_pages
    UNION ALL SELECT 'ceap_pages', path, batch_id, landed_at, payload, 'envelope' FROM ceap_pages
    UNION ALL SELECT 'company_files', path, batch_id, landed_at, payload, 'company' FROM company_files
    UNION ALL SELECT 'amendment_pages', path, batch_id, landed_at, payload, 'array' FROM amendment_pages
    UNION ALL SELECT 'sanction_pages', path, batch_id, landed_at, payload, 'array' FROM sanction_pages
    UNION ALL SELECT 'contract_pages', path, batch_id, landed_at, payload, 'array' FROM contract_pages
    UNION ALL SELECT 'servant_pages', path, batch_id, landed_at, payload, 'array' FROM servant_pages
), files AS (
    SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY tabela, path ORDER BY landed_at) = 1
), checked AS (
    SELECT tabela, path, batch_id,
        CASE WHEN NOT json_valid(payload) THEN false
             WHEN shape = 'envelope' THEN json_type(payload) = 'OBJECT' AND coalesce(json_type(payload, '$.dados') = 'ARRAY', false)
             WHEN shape = 'company' THEN json_type(payload) = 'OBJECT' AND list_contains(json_keys(payload), 'cnpj')
             ELSE json_type(payload) = 'ARRAY' END AS valido,
        CASE WHEN NOT json_valid(payload) THEN NULL
             WHEN shape = 'envelope' AND coalesce(json_type(payload, '$.dados') = 'ARRAY', false)
                 THEN json_array_length(payload, '$.dados')
             WHEN shape = 'company' THEN 1
             WHEN shape = 'array' AND json_type(payload) = 'ARRAY' THEN json_array_length(payload) END AS n
    FROM files
), health AS (
    SELECT tabela, batch_id, sum(CASE WHEN valido THEN 0 ELSE 1 END) AS rejeitados,
        sum(CASE WHEN valido THEN n END) AS registros
    FROM checked GROUP BY tabela, batch_id
), rows_ AS (
    SELECT tabela, batch_id, count(*) AS linhas, count(DISTINCT path) AS arquivos, min(landed_at) AS primeiro,
        max(landed_at) AS ultimo
    FROM landed GROUP BY tabela, batch_id
)
SELECT r.tabela, r.batch_id, CAST(r.linhas AS BIGINT) AS linhas, CAST(r.arquivos AS BIGINT) AS arquivos,
    CAST(r.linhas - r.arquivos AS BIGINT) AS repetidos, CAST(coalesce(h.rejeitados, 0) AS BIGINT) AS rejeitados,
    CAST(h.registros AS BIGINT) AS registros, r.primeiro, r.ultimo
FROM rows_ r LEFT JOIN health h ON h.tabela = r.tabela AND h.batch_id = r.batch_id

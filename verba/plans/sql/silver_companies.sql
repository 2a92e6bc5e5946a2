-- Companies, oldest snapshot per CNPJ.
WITH x AS (SELECT 1), company_files_d AS (
    SELECT * FROM company_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1
), company_accepted AS (
    SELECT landed_at, batch_id, seq, payload FROM company_files_d
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
               AND list_contains(json_keys(payload), 'cnpj') ELSE false END
), companies AS (
    SELECT translate(NULLIF(json_extract_string(payload, '$.cnpj'), ''), './-', '') AS cnpj,
        NULLIF(json_extract_string(payload, '$.razao_social'), '') AS razao_social,
        NULLIF(json_extract_string(payload, '$.nome_fantasia'), '') AS nome_fantasia,
        CASE WHEN regexp_full_match(NULLIF(json_extract_string(payload, '$.data_inicio_atividade'), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?') THEN TRY_CAST(substr(json_extract_string(payload, '$.data_inicio_atividade'), 1, 10) AS DATE) WHEN regexp_full_match(NULLIF(json_extract_string(payload, '$.data_inicio_atividade'), ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(payload, '$.data_inicio_atividade'), '%d/%m/%Y') AS DATE) END AS data_abertura,
        CASE WHEN regexp_full_match(NULLIF(json_extract_string(payload, '$.capital_social'), ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(TRY_CAST(json_extract_string(payload, '$.capital_social') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS capital_social,
        NULLIF(json_extract_string(payload, '$.descricao_situacao_cadastral'), '') AS situacao_cadastral,
        NULLIF(json_extract_string(payload, '$.cnae_fiscal_descricao'), '') AS cnae_principal_descricao,
        NULLIF(json_extract_string(payload, '$.uf'), '') AS uf,
        NULLIF(json_extract_string(payload, '$.municipio'), '') AS municipio
    FROM company_accepted
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY landed_at, batch_id, seq) = 1
)
SELECT * FROM companies

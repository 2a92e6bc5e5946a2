-- Distinct civil servants.
WITH x AS (SELECT 1), serv_files AS (
    SELECT * FROM servant_pages QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1
), serv_accepted AS (
    SELECT *, CAST(payload AS JSON) AS d FROM serv_files
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
), serv_positions AS (
    SELECT *, unnest(range(CAST(json_array_length(d) AS BIGINT)))::INTEGER AS pos FROM serv_accepted
), serv_items AS (
    SELECT *, json_extract(d, '$[' || pos || ']') AS e FROM serv_positions
), servants AS (
    SELECT DISTINCT NULLIF(json_extract_string(e, '$.nome'), '') AS nome, translate(NULLIF(json_extract_string(e, '$.cpf'), ''), '.-', '') AS cpf,
        NULLIF(json_extract_string(e, '$.orgaoServidorLotacao'), '') AS orgao_lotacao, NULLIF(json_extract_string(e, '$.orgaoServidorExercicio'), '') AS orgao_exercicio,
        NULLIF(json_extract_string(e, '$.cargo'), '') AS cargo, NULLIF(json_extract_string(e, '$.funcao'), '') AS funcao
    FROM serv_items WHERE json_type(e) = 'OBJECT'
)
SELECT * FROM servants

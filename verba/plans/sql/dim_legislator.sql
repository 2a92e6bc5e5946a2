-- Legislator dimension with dense keys.
WITH x AS (SELECT 1), roster_files AS (
    SELECT * FROM roster_pages QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1
), roster_accepted AS (
    SELECT path, batch_id, seq, landed_at, json_extract(payload, '$.dados') AS d
    FROM roster_files
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
               AND json_type(payload, '$.dados') = 'ARRAY' ELSE false END
), roster_positions AS (
    SELECT *, unnest(range(CAST(json_array_length(d) AS BIGINT)))::INTEGER AS pos FROM roster_accepted
), roster_items AS (
    SELECT landed_at, batch_id, seq, pos, json_extract(d, '$[' || pos || ']') AS e FROM roster_positions
), legislators AS (
    SELECT CASE WHEN regexp_full_match(NULLIF(json_extract_string(e, '$.id'), ''), '-?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS deputado_id,
        NULLIF(json_extract_string(e, '$.nome'), '') AS nome_parlamentar,
        NULLIF(json_extract_string(e, '$.siglaPartido'), '') AS sigla_partido,
        NULLIF(json_extract_string(e, '$.siglaUf'), '') AS sigla_uf,
        CASE WHEN regexp_full_match(NULLIF(json_extract_string(e, '$.idLegislatura'), ''), '-?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$.idLegislatura') AS INTEGER) END AS id_legislatura,
        NULLIF(json_extract_string(e, '$.urlFoto'), '') AS url_foto,
        NULLIF(json_extract_string(e, '$.email'), '') AS email
    FROM roster_items
    QUALIFY row_number() OVER (PARTITION BY deputado_id ORDER BY landed_at, batch_id, seq, pos) = 1
), dim_legislator AS (
    SELECT CAST(row_number() OVER (ORDER BY deputado_id NULLS LAST) AS BIGINT) AS parlamentar_key, deputado_id,
        nome_parlamentar, sigla_partido, sigla_uf, id_legislatura, email
    FROM legislators
)
SELECT * FROM dim_legislator

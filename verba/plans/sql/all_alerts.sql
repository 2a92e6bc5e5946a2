-- The six rules' alerts.
WITH ceap_files AS (
    SELECT * FROM ceap_pages QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1
), accepted AS (
    SELECT path, batch_id, seq, landed_at, req_deputado_id, json_extract(payload, '$.dados') AS d
    FROM ceap_files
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
), roster_files AS (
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
), company_files_d AS (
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
), sanction_files AS (
    SELECT * FROM sanction_pages QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq) = 1
), sanction_accepted AS (
    SELECT path, batch_id, seq, landed_at, lista, CAST(payload AS JSON) AS d FROM sanction_files
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
), sanction_positions AS (
    SELECT *, unnest(range(CAST(json_array_length(d) AS BIGINT)))::INTEGER AS pos FROM sanction_accepted
), sanction_items AS (
    SELECT lista, landed_at, batch_id, seq, pos, json_extract(d, '$[' || pos || ']') AS e FROM sanction_positions
), sanctions AS (
    SELECT lista, translate(NULLIF(json_extract_string(e, '$.sancionado.codigoFormatado'), ''), './-', '') AS cnpj,
        NULLIF(json_extract_string(e, '$.tipoSancao.descricaoResumida'), '') AS tipo_sancao,
        CASE WHEN regexp_full_match(NULLIF(json_extract_string(e, '$.dataInicioSancao'), ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(e, '$.dataInicioSancao'), '%d/%m/%Y') AS DATE) END AS data_inicio,
        CASE WHEN regexp_full_match(NULLIF(json_extract_string(e, '$.dataFimSancao'), ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(e, '$.dataFimSancao'), '%d/%m/%Y') AS DATE) END AS data_fim,
        NULLIF(json_extract_string(e, '$.orgaoSancionador.nome'), '') AS orgao_sancionador,
        landed_at, batch_id, seq, pos
    FROM sanction_items WHERE json_type(e) = 'OBJECT'
), dim_supplier AS (
    SELECT CAST(row_number() OVER (ORDER BY cnpj_cpf_fornecedor NULLS LAST) AS BIGINT) AS fornecedor_key,
        cnpj_cpf_fornecedor, nome_fornecedor
    FROM (SELECT cnpj_cpf_fornecedor, nome_fornecedor FROM silver
          QUALIFY row_number() OVER (PARTITION BY cnpj_cpf_fornecedor
              ORDER BY ano_referencia NULLS LAST, mes_referencia NULLS LAST, cod_documento NULLS LAST) = 1)
), dim_category AS (
    SELECT CAST(row_number() OVER (ORDER BY descricao_despesa NULLS LAST) AS BIGINT) AS categoria_key, descricao_despesa
    FROM (SELECT DISTINCT tipo_despesa AS descricao_despesa FROM silver)
), detail AS (
    SELECT s.despesa_key, l.deputado_id, l.nome_parlamentar, l.sigla_partido, l.sigla_uf, s.cnpj_cpf_fornecedor, d.nome_fornecedor,
        s.tipo_despesa AS categoria, s.cod_documento, s.data_documento, s.ano_referencia, s.mes_referencia,
        s.valor_liquido
    FROM (SELECT *, CAST(row_number() OVER (ORDER BY ano_referencia NULLS LAST, mes_referencia NULLS LAST,
              cod_documento NULLS LAST) AS BIGINT) AS despesa_key FROM silver) s
    JOIN dim_legislator l ON s.deputado_id = l.deputado_id
    JOIN dim_supplier d ON s.cnpj_cpf_fornecedor IS NOT DISTINCT FROM d.cnpj_cpf_fornecedor
), activity AS (
    SELECT deputado_id, cnpj_cpf_fornecedor, min(data_documento) AS primeira_despesa,
        CAST(sum(valor_liquido) AS DECIMAL(18,2)) AS total_recebido, CAST(count(*) AS BIGINT) AS qtd_notas
    FROM silver GROUP BY deputado_id, cnpj_cpf_fornecedor
), share AS (
    SELECT deputado_id, cnpj_cpf_fornecedor, any_value(nome_parlamentar) AS nome_parlamentar,
        any_value(sigla_partido) AS sigla_partido, any_value(nome_fornecedor) AS nome_fornecedor,
        CAST(sum(valor_liquido) AS DECIMAL(18,2)) AS valor_fornecedor
    FROM detail GROUP BY deputado_id, cnpj_cpf_fornecedor
), share_total AS (
    SELECT *, CAST(sum(valor_fornecedor) OVER (PARTITION BY deputado_id) AS DECIMAL(18,2)) AS valor_total FROM share
), rule_concentration AS (
    SELECT deputado_id, 'SPD-001' AS code, 2 AS score,
        'Fornecedor concentra ' || CAST(CAST(CAST(CASE WHEN valor_total <> 0 THEN CAST(sign(CAST(valor_fornecedor * 100 AS HUGEINT)) * sign(CAST(valor_total * 100 AS HUGEINT)) * ((2 * abs(CAST(valor_fornecedor * 100 AS HUGEINT)) * 10000 + abs(CAST(valor_total * 100 AS HUGEINT))) // (2 * abs(CAST(valor_total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(20,2)) AS DOUBLE) AS VARCHAR) || '% dos gastos do parlamentar' AS description,
        nome_parlamentar, sigla_partido, cnpj_cpf_fornecedor, nome_fornecedor, valor_fornecedor, valor_total,
        CAST(CASE WHEN valor_total <> 0 THEN CAST(sign(CAST(valor_fornecedor * 100 AS HUGEINT)) * sign(CAST(valor_total * 100 AS HUGEINT)) * ((2 * abs(CAST(valor_fornecedor * 100 AS HUGEINT)) * 10000 + abs(CAST(valor_total * 100 AS HUGEINT))) // (2 * abs(CAST(valor_total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(20,2)) AS percentual
    FROM share_total WHERE valor_total > 0 AND valor_fornecedor > valor_total * 0.40
), baseline AS (
    SELECT CAST(avg(valor_liquido) AS DOUBLE) AS media, stddev_samp(CAST(valor_liquido AS DOUBLE)) AS desvio_padrao,
        CAST(avg(valor_liquido) AS DOUBLE) + 3 * stddev_samp(CAST(valor_liquido AS DOUBLE)) AS limite
    FROM silver
), rule_outlier_invoice AS (
    SELECT d.deputado_id, 'SPD-002' AS code, 2 AS score,
        'Nota fiscal com valor R$' || format('{:,.2f}', CAST(round(CAST(d.valor_liquido AS DECIMAL(38,6)), 2) AS DOUBLE)) || ' acima de 3 desvios padrão (limite: R$'
            || format('{:,.2f}', CAST(round(CAST(b.limite AS DECIMAL(38,6)), 2) AS DOUBLE)) || ')' AS description,
        d.cod_documento, d.valor_liquido AS valor, d.nome_fornecedor, d.cnpj_cpf_fornecedor, b.media, b.desvio_padrao,
        b.limite
    FROM detail d, baseline b
    WHERE b.desvio_padrao IS NOT NULL AND b.desvio_padrao <> 0 AND CAST(d.valor_liquido AS DOUBLE) > b.limite
), rule_new_supplier AS (
    SELECT a.deputado_id, 'SUP-001' AS code, 2 AS score,
        'Fornecedor criado ' || CAST(g.m AS VARCHAR) || ' meses antes da primeira despesa' AS description,
        a.cnpj_cpf_fornecedor AS cnpj, s.nome_fornecedor, c.data_abertura, a.primeira_despesa,
        CAST(g.m AS INTEGER) AS meses_diferenca, a.total_recebido, a.qtd_notas
    FROM activity a JOIN companies c ON a.cnpj_cpf_fornecedor = c.cnpj
    JOIN dim_supplier s ON s.cnpj_cpf_fornecedor = a.cnpj_cpf_fornecedor,
    LATERAL (SELECT 12 * (year(a.primeira_despesa) - year(c.data_abertura))
        + (month(a.primeira_despesa) - month(c.data_abertura)) AS m) g
    WHERE length(a.cnpj_cpf_fornecedor) >= 14 AND g.m < 12
), rule_capital_mismatch AS (
    SELECT a.deputado_id, 'SUP-002' AS code, 2 AS score,
        'Fornecedor recebeu ' || CAST(CAST(CAST(CASE WHEN c.capital_social <> 0 THEN CAST(sign(CAST(a.total_recebido * 100 AS HUGEINT)) * sign(CAST(c.capital_social * 100 AS HUGEINT)) * ((2 * abs(CAST(a.total_recebido * 100 AS HUGEINT)) * 10000 + abs(CAST(c.capital_social * 100 AS HUGEINT))) // (2 * abs(CAST(c.capital_social * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(20,2)) AS DOUBLE) AS VARCHAR) || '% do seu capital social' AS description,
        a.cnpj_cpf_fornecedor AS cnpj, s.nome_fornecedor, c.capital_social, a.total_recebido, a.qtd_notas,
        CAST(CASE WHEN c.capital_social <> 0 THEN CAST(sign(CAST(a.total_recebido * 100 AS HUGEINT)) * sign(CAST(c.capital_social * 100 AS HUGEINT)) * ((2 * abs(CAST(a.total_recebido * 100 AS HUGEINT)) * 10000 + abs(CAST(c.capital_social * 100 AS HUGEINT))) // (2 * abs(CAST(c.capital_social * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(20,2)) AS percentual_do_capital
    FROM activity a JOIN companies c ON a.cnpj_cpf_fornecedor = c.cnpj
    JOIN dim_supplier s ON s.cnpj_cpf_fornecedor = a.cnpj_cpf_fornecedor
    WHERE length(a.cnpj_cpf_fornecedor) >= 14 AND c.capital_social > 0 AND a.total_recebido > c.capital_social
), first_CEIS AS (
    SELECT * FROM sanctions WHERE lista = 'CEIS'
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY landed_at, batch_id, seq, pos) = 1
), rule_ceis AS (
    SELECT a.deputado_id, 'SUP-003' AS code, 3 AS score, 'Fornecedor consta no CEIS (empresas inidôneas)' AS description,
        a.cnpj_cpf_fornecedor AS cnpj, s.nome_fornecedor, a.total_recebido, e.tipo_sancao, e.data_inicio, e.data_fim, e.orgao_sancionador
    FROM activity a JOIN first_CEIS e ON a.cnpj_cpf_fornecedor = e.cnpj
    JOIN dim_supplier s ON s.cnpj_cpf_fornecedor = a.cnpj_cpf_fornecedor
    WHERE length(a.cnpj_cpf_fornecedor) >= 14
), first_CNEP AS (
    SELECT * FROM sanctions WHERE lista = 'CNEP'
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY landed_at, batch_id, seq, pos) = 1
), rule_cnep AS (
    SELECT a.deputado_id, 'SUP-004' AS code, 3 AS score, 'Fornecedor consta no CNEP (empresas punidas)' AS description,
        a.cnpj_cpf_fornecedor AS cnpj, s.nome_fornecedor, a.total_recebido, e.tipo_sancao, e.data_inicio, e.data_fim
    FROM activity a JOIN first_CNEP e ON a.cnpj_cpf_fornecedor = e.cnpj
    JOIN dim_supplier s ON s.cnpj_cpf_fornecedor = a.cnpj_cpf_fornecedor
    WHERE length(a.cnpj_cpf_fornecedor) >= 14
), all_alerts AS (
    SELECT deputado_id, code, description, score, cnpj_cpf_fornecedor AS cnpj_cpf, nome_fornecedor,
        CAST(NULL AS VARCHAR) AS cod_documento FROM rule_concentration
    UNION ALL SELECT deputado_id, code, description, score, cnpj_cpf_fornecedor, nome_fornecedor, cod_documento
        FROM rule_outlier_invoice
    UNION ALL SELECT deputado_id, code, description, score, cnpj, nome_fornecedor, NULL FROM rule_new_supplier
    UNION ALL SELECT deputado_id, code, description, score, cnpj, nome_fornecedor, NULL FROM rule_capital_mismatch
    UNION ALL SELECT deputado_id, code, description, score, cnpj, nome_fornecedor, NULL FROM rule_ceis
    UNION ALL SELECT deputado_id, code, description, score, cnpj, nome_fornecedor, NULL FROM rule_cnep
), per_leg AS (
    SELECT deputado_id, count(*) AS n, sum(score) AS s FROM all_alerts GROUP BY deputado_id
), risk AS (
    SELECT coalesce(r.deputado_id, p.deputado_id) AS deputado_id, CAST(coalesce(p.n, 0) AS BIGINT) AS qtd_alertas,
        CAST(coalesce(p.s, 0) AS BIGINT) AS score_total
    FROM (SELECT deputado_id FROM dim_legislator) r FULL OUTER JOIN per_leg p ON r.deputado_id = p.deputado_id
)
SELECT * FROM all_alerts

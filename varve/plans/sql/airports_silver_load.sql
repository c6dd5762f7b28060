SELECT icao, ciad, nome, municipio, uf AS uf_nome, municipio_servido, uf_servido AS uf_servido_nome,
       latitude AS latitude_dms, longitude AS longitude_dms,
       CASE WHEN regexp_full_match(altitude, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *')
            THEN try_cast(replace(altitude, ',', '.') AS DOUBLE) END AS altitude_m,
       situacao, _ingerido_em
FROM airports

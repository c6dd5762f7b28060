"""Catalog metadata for the published flight tables: names, descriptions, tags and upstream sources.

Users and tools rely on the column comments to choose columns, so they document what values mean, especially nulls.
"""

from varve.lake.catalog import TableSpec

DOMAIN = "aviacao"

_AUDIT_COMMENTS = {
    "_arquivo_origem": "Name of the file that the row came in.",
    "_ingerido_em": "When the row's file was loaded, in UTC.",
    "_transformado_em": "When Silver was built, in UTC.",
    "_quarentenado_em": "When the row was copied to the quarantine, in UTC.",
    "_processado_em": "When Gold was built, in UTC.",
}

_TIME_COMMENTS = {
    "partida_prevista": "scheduled departure, on the origin's clock",
    "partida_real": "actual departure, on the origin's clock",
    "chegada_prevista": "scheduled arrival, on the destination's clock",
    "chegada_real": "actual arrival, on the destination's clock",
}

_FLIGHT_COMMENTS = {
    "icao_empresa": "ICAO code of the operating carrier.",
    "numero_voo": "Flight number. It recurs from day to day and may cover several legs, so it is no key.",
    "codigo_di": "Code for how the leg was authorised, such as regular, extra or charter.",
    "codigo_tipo_linha": "Line type: N and C are domestic, I and G international.",
    "icao_origem": "ICAO code of the airport of departure.",
    "icao_destino": "ICAO code of the airport of arrival.",
    **{name: f"The {description}." for name, description in _TIME_COMMENTS.items()},
    **{
        f"{name}_data": f"Date of the {description}."
        for name, description in _TIME_COMMENTS.items()
    },
    **{
        f"{name}_hora": f"Time as HH:mm of the {description}."
        for name, description in _TIME_COMMENTS.items()
    },
    "situacao_voo": "Status as reported: REALIZADO for flown, CANCELADO for cancelled.",
    "codigo_justificativa": "Reason that the carrier gave for a delay or cancellation; rarely reported.",
    "atraso_partida_min": "Whole minutes by which the leg left late; negative if early, null if a time is absent.",
    "atraso_chegada_min": "Whole minutes by which the leg arrived late; negative if early, null if a time is absent.",
    "minutos_recuperados": "Departure delay minus arrival delay. A leg that makes up time may still arrive late.",
    **_AUDIT_COMMENTS,
}

_QUARANTINE_COMMENTS = {
    **_FLIGHT_COMMENTS,
    "origem_no_cadastro": "Whether the origin is in the airport registry, which has no foreign airports.",
    "destino_no_cadastro": "Whether the destination is in the airport registry, which has no foreign airports.",
    "empresa_no_cadastro": "Whether the carrier is in either carrier registry.",
    "motivos_quarentena": "Names of all rules that the row breaks, in rule order.",
}

_CARRIER_COMMENTS = {
    "icao": "ICAO code of the carrier. Most small operators have none, and a code may repeat.",
    "sigla_iata": "Two-character IATA code.",
    "razao_social": "Registered company name.",
    "servico": "Kinds of air service that the carrier may offer.",
    "cidade": "Town of the head office.",
    "uf": "State of the head office, abbreviated.",
    "situacao": "Status in the registry; ATIVA means active.",
    "origem_cadastro": "Registry that the row is from: nacional or estrangeira.",
    **_AUDIT_COMMENTS,
}

_AIRPORT_COMMENTS = {
    "icao": "ICAO code of the airport.",
    "ciad": "Number of the airport in the national registry.",
    "nome": "Name of the airport.",
    "municipio": "Town in which the airport lies.",
    "municipio_servido": "Town that the airport serves.",
    **dict.fromkeys(
        ("uf", "uf_nome"), "Full name of the state in which the airport lies."
    ),
    **dict.fromkeys(
        ("uf_servido", "uf_servido_nome"),
        "Full name of the state that the airport serves.",
    ),
    **dict.fromkeys(
        ("latitude", "latitude_dms"),
        "Latitude as text in degrees, minutes and seconds.",
    ),
    **dict.fromkeys(
        ("longitude", "longitude_dms"),
        "Longitude as text in degrees, minutes and seconds.",
    ),
    "altitude": "Altitude in metres, as text with a decimal comma.",
    "altitude_m": "Altitude in metres; null if the registry's text is not a number.",
    "situacao": "Status in the registry.",
    "retired": "Whether the newest edition of the registry no longer lists the code.",
    **_AUDIT_COMMENTS,
}

_CODE_COMMENTS = {
    "dominio": "Flight column that the code belongs to.",
    "codigo": "The code as flights write it.",
    "descricao": "What the code means.",
    **_AUDIT_COMMENTS,
}

_LOCATION_COMMENT_TEMPLATES = {
    "nome_aeroporto": "Name of the {}; a placeholder with its code if it is not registered.",
    "municipio": "Town of the {}; null if it is not registered.",
    "uf": "Full state name of the {}; null if it is not registered.",
    "pais": "Brasil or Exterior, told from the code of the {}.",
}

_DIMENSION_COMMENTS = {
    "icao_aeroporto": "ICAO code; the key for both ends of a leg.",
    "nome_aeroporto": _LOCATION_COMMENT_TEMPLATES["nome_aeroporto"].format("airport"),
    **{
        f"{prefix}_aeroporto": _LOCATION_COMMENT_TEMPLATES[prefix].format("airport")
        for prefix in ("municipio", "uf", "pais")
    },
    "no_cadastro_anac": "Whether the airport is registered. False is normal for a foreign airport.",
    **_AUDIT_COMMENTS,
}

_WIDE_COMMENTS = {
    **_FLIGHT_COMMENTS,
    "nome_companhia": "Name of the carrier; a placeholder with its code if it is not registered.",
    "descricao_di": "The authorisation in words; a placeholder if its code is not catalogued.",
    "descricao_tipo_linha": "The line type in words; a placeholder if its code is not catalogued.",
    "escopo_voo": "Domestico, Internacional or Nao classificado, by line type and not by airport.",
    **{
        f"{prefix}_origem": template.format("airport of departure")
        for prefix, template in _LOCATION_COMMENT_TEMPLATES.items()
    },
    **{
        f"{prefix}_destino": template.format("airport of arrival")
        for prefix, template in _LOCATION_COMMENT_TEMPLATES.items()
    },
    "rota_icao": "Directed route by airport codes. Group by this.",
    "rota_municipios": "Directed route by towns, for display; the code stands in for an unknown town.",
    "hora_partida_prevista": "Hour of the scheduled departure, 0 to 23.",
    "dia_semana": "Weekday of the scheduled departure, domingo to sabado.",
    "mes_referencia": "First day of the scheduled departure's month; null for an unscheduled leg.",
    "atraso_fora_de_faixa": "Whether a delay was below -2 or above 24 hours. All three delay figures are then null.",
    "partida_pontual": "Whether the leg left at most 15 minutes late. Null means unrated, which is not late.",
    "chegada_pontual": "Whether the leg arrived at most 15 minutes late. Null means unrated, which is not late.",
    "voo_realizado": "Whether the leg was flown.",
    "voo_cancelado": "Whether the leg was cancelled. It then counts as a flight but has no delay.",
}

_FACT_COMMENTS = {
    **_WIDE_COMMENTS,
    "rota": _WIDE_COMMENTS["rota_icao"],
    "cadastro_companhia": "Registry that names the carrier, nacional or estrangeira; null if neither does.",
}

_MANIFEST_COMMENTS = {
    "dataset": "Kind of file: vra for flights, referencias for registries.",
    "file_name": "Name of the landed file.",
    "size_bytes": "Size of the file in bytes.",
    "sha256_16": "First 16 hexadecimal digits of the file's SHA-256.",
    "landed_at": "When the file landed, in UTC.",
}


def _table(
    qualified_name: str,
    description: str,
    column_comments: dict[str, str],
    *sources: TableSpec,
    **tags: str,
) -> TableSpec:
    """Build a table spec from a `layer.table` name.

    Tag keys: `camada` (layer), `dominio` (domain), `grao` (grain), `fonte` (source), `padrao` (pattern) and
    `consumo` (consumer).
    """
    layer, table_name = qualified_name.split(".")
    source_names = [source.qualified_name for source in sources]
    return TableSpec(
        layer,
        table_name,
        description,
        column_comments,
        {"camada": layer, "dominio": DOMAIN, **tags},
        source_names,
    )


BRONZE_FLIGHTS = _table(
    "bronze.vra",
    "Flight records as they landed: all text, repeats included.",
    _FLIGHT_COMMENTS,
)
BRONZE_AIRPORTS = _table(
    "bronze.aerodromos",
    "The registry of domestic airports as it landed.",
    _AIRPORT_COMMENTS,
)
BRONZE_NATIONAL = _table(
    "bronze.empresas_nacionais",
    "The registry of national carriers as it landed.",
    _CARRIER_COMMENTS,
)
BRONZE_FOREIGN = _table(
    "bronze.empresas_estrangeiras",
    "The registry of foreign carriers as it landed.",
    _CARRIER_COMMENTS,
)
BRONZE_CODES = _table(
    "bronze.codigos_operacao",
    "The hand-kept meanings of operation codes.",
    _CODE_COMMENTS,
)
MANIFEST = _table(
    "bronze.manifesto", "Size and checksum of every landed file.", _MANIFEST_COMMENTS
)

SILVER_FLIGHTS = _table(
    "silver.vra",
    "Typed flight records with their delays. Exactly the rows of Bronze.",
    _FLIGHT_COMMENTS,
    BRONZE_FLIGHTS,
    grao="etapa_de_voo",
    fonte="ANAC-VRA",
)
SILVER_CARRIERS = _table(
    "silver.empresas",
    "Both carrier registries in one table, unfiltered.",
    _CARRIER_COMMENTS,
    BRONZE_NATIONAL,
    BRONZE_FOREIGN,
    grao="empresa",
    fonte="ANAC-Operador-Aereo",
)
SILVER_AIRPORTS = _table(
    "silver.aerodromos",
    "The typed airport registry, unfiltered.",
    _AIRPORT_COMMENTS,
    BRONZE_AIRPORTS,
    grao="aerodromo",
    fonte="ANAC-Aerodromos",
)
SILVER_CODES = _table(
    "silver.codigos_operacao",
    "The meanings of authorisation and line type codes.",
    _CODE_COMMENTS,
    BRONZE_CODES,
    grao="codigo",
    fonte="ANAC-seed",
)
MERGED_AIRPORTS = _table(
    "silver.aerodromos_consolidados",
    "The latest entry of every airport code that any edition of the registry has listed.",
    _AIRPORT_COMMENTS,
    BRONZE_AIRPORTS,
    grao="aerodromo",
)
QUARANTINE = _table(
    "silver.vra_quarentena",
    "A copy of the flight records that break the data contract, with the reasons. They stay in Silver and Gold.",
    _QUARANTINE_COMMENTS,
    SILVER_FLIGHTS,
    SILVER_AIRPORTS,
    SILVER_CARRIERS,
    grao="etapa_de_voo",
)

AIRPORT_DIMENSION = _table(
    "gold.dim_aeroporto",
    "Every airport that a flight uses, registered or not.",
    _DIMENSION_COMMENTS,
    SILVER_FLIGHTS,
    SILVER_AIRPORTS,
    grao="aeroporto",
    padrao="dimensao",
    consumo="bi",
)
FACT = _table(
    "gold.fato_voos",
    "One row per distinct leg, rated for punctuality, with its carrier and operation codes spelled out.",
    _FACT_COMMENTS,
    SILVER_FLIGHTS,
    SILVER_CARRIERS,
    SILVER_CODES,
    grao="etapa_de_voo",
    padrao="fato",
    consumo="bi",
)
WIDE = _table(
    "gold.obt_voos",
    "One row per distinct leg with every name resolved, so that reports need no join.",
    _WIDE_COMMENTS,
    FACT,
    AIRPORT_DIMENSION,
    grao="etapa_de_voo",
    padrao="obt",
    consumo="genie",
)

BRONZE_TABLES = (
    BRONZE_FLIGHTS,
    BRONZE_AIRPORTS,
    BRONZE_NATIONAL,
    BRONZE_FOREIGN,
    BRONZE_CODES,
)
SILVER_TABLES = (SILVER_FLIGHTS, SILVER_CARRIERS, SILVER_AIRPORTS, SILVER_CODES)
GOLD_TABLES = (AIRPORT_DIMENSION, FACT, WIDE)

"""Business vocabulary for parsing natural-language questions in Portuguese or English.

Every token in a question must be covered by a term. Patterns match lowercase tokens with accents removed.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from varve.flights.filters import InFilter, parse_period
from varve.flights.gold import ABROAD, DOMESTIC, HOME, INTERNATIONAL, WEEKDAYS
from varve.flights.propagation import EVENING_HOURS, MORNING_HOURS

ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"
MAX_PHRASE_WORDS = 12
HOUR_COLUMN = "hora_partida_prevista"

_ENGLISH_WEEKDAYS = "sunday monday tuesday wednesday thursday friday saturday".split()
_NUMBER_WORDS = "two|dois|duas three|tres four|quatro five|cinco six|seis seven|sete eight|oito nine|nove ten|dez".split()


def _build_hour_filter(first_hour: int, last_hour: int) -> InFilter:
    return InFilter(HOUR_COLUMN, tuple(range(first_hour, last_hour + 1)))


# Term kind -> canonical meaning -> regex matching its synonyms.
TERMS: dict[str, dict[object, str]] = {
    "grouping": {
        "destination": r"(aeroportos? de )?destinos?|destinations?( airports?)?",
        "origin": r"(aeroportos? de )?orige(m|ns)|origins?( airports?)?",
        "airport": r"aeroportos?|airports?",
        "route": r"rotas?|routes?",
        "carrier": r"(companhias?|empresas?)( aereas?)?|airlines?|carriers?",
        "line_type": r"tipos? de linha|line types?",
        "weekday": r"dias? da semana|weekday|days? of the week",
        "hour": r"horas?|horarios?|longo do dia|hours?( of the day)?|time of day|(over|through|throughout) the day",
        "day": r"dias?|diari[oa]|days?|daily",
        "month": r"mes|meses|mensal|months?|monthly",
        "scope": r"escopos?|scopes?",
    },
    "subject": {
        "delay": r"atraso|delay",
        "late": r"atras(os|a|am|ou|aram|ad[oa]s?)|delays|delayed|late|lateness",
        "punctual": r"pontua(l|is|lidade)|no horario|punctual(ity)?|on time",
        "cancelled": r"cancel(s|l?ed|l?ations?|a|am|ou|aram|ad[oa]s?|amentos?)?",
        "recovered": r"recuper(a|am|ou|aram|acao|ados?)|recover(s|ed|y)?|ma(ke|kes|de) up",
        "gap": r"diferenca|difference|gap",
        "inherited": r"herda(do|m)?|(inherit(s|ed)?|carrie[sd] over)( from| to| into)?",
        "flights": r"movimentad[oa]s?|busy|busiest",
    },
    "form": {
        "count": r"quant[oa]s|numero|quantidade|how many|number|count",
        "share": r"taxas?|percentual|porcentagem|frequencia|share|rates?|percent(age)?|%|often",
        "mean": r"medi[oa]s?|(quantos )?minutos|mean|average|(how many )?minutes",
    },
    "event": {
        "departure": r"partidas?|saidas?|partem|saem|departures?|departs?|departed|leaves?",
        "arrival": r"chegadas?|chega|chegam|chegaram|arrivals?|arrives?|arrived",
    },
    "direction": {
        "most": r"mais|most|more",
        "fewest": r"menos|least|less|fewe(r|st)",
        "highest": r"maior(es)?|highe(r|st)|largest|biggest|greatest",
        "lowest": r"menor(es)?|lowe(r|st)|smallest",
        "best": r"melhor(es)?|best|better",
        "worst": r"pior(es)?|worst|worse",
        "not": r"nao|not",
    },
    "filter": {
        _build_hour_filter(*MORNING_HOURS): r"manhas?|mornings?",
        _build_hour_filter(
            MORNING_HOURS[1] + 1, EVENING_HOURS[0] - 1
        ): r"(a|da|de) tarde|afternoons?",
        _build_hour_filter(*EVENING_HOURS): r"noites?|noturn[oa]s?|evenings?",
        InFilter(
            "dia_semana", (WEEKDAYS[6], WEEKDAYS[0])
        ): r"fi(m|ns) de semana|weekends?",
        **{
            InFilter("dia_semana", (day,)): f"{english_day}s?|{day}s?( feiras?)?"
            for day, english_day in zip(WEEKDAYS, _ENGLISH_WEEKDAYS)
        },
    },
    "scope": {
        DOMESTIC: r"domestic([oa]s?)?|naciona(l|is)",
        INTERNATIONAL: r"internaciona(l|is)|international",
    },
    "nationality": {
        HOME: r"brasileir[oa]s?|brazilian",
        ABROAD: r"estrangeir[oa]s?|foreign",
    },
    "place": {
        InFilter("pais", (HOME,)): r"bra[sz]il",
        InFilter("pais", (ABROAD,)): r"exterior|abroad",
    },
    "side": {
        "origem": r"from|out of|(saindo|partindo|vindos) d[eoa]",
        "destino": r"to|into|para",
    },
    "flights": {None: r"voos|flights"},
    "which": {None: r"quais|which|top|list|liste|rank|ranking"},
    "versus": {
        None: r"(mais|menos) (do )?que|do que|ou|than|or|versus|vs|compared (to|with)"
    },
    "between": {None: r"entre|between"},
    "and": {None: r"e|and|,"},
    "stop": {None: r"[?;—]|, (e|and)"},
    "filler": {
        "verb": r"is|are|was|were|do|does|did|has|have|had|gets?|happens?|delivers?|concentrates?"
        r"|sao|foi|foram|tem|teve|tiveram|ha|houve|acontecem?|entregam?|concentram?",
        "change": r"develops?|evolves?|changes?|vary|varies|builds? up|evolui|variam?",
        None: r"the|an?|of|in|on|at|by|per|for|with|during|each|every|what|how( much)?|s|it|its|they|their|that|this"
        r"|there|ones|only|show|me|please|compare|overall|in total|flight|in the air|time|to fly"
        r"|[oa]s?|aos?|d[eoa]s?|em|n[oa]s?|por|pel[oa]s?|com|durante|cada|qual|que|como|quanto|isso|se|apenas|mostre"
        r"|no geral|no total|voo|no ar|tempo|para voar"
        r"|controlando (por|pelo) porte( d[ea] operacao)?|controlling for (operation )?size",
    },
    # Unsupported phrases that would be misinterpreted if matched token by token.
    "unknown": {
        None: r"over time|longo do tempo|flight time|tempo de voo|this (month|day)|at least|pelo menos|at most"
        r"|(segunda|quarta|quinta|sexta) (mais|menos|maior|menor|melhor|pior)|may (cancel|recover|arrive|depart|have)"
        r"|no (cancel\w*|delay\w*|late|flights?|recover\w*|punctual|on|arriv\w*|depart\w*|international|domestic)"
    },
}


@dataclass(frozen=True)
class Term:
    kind: str
    meaning: object
    words: str


def extract_terms(
    question: str, entities: Mapping[str, Term] | None = None
) -> list[Term]:
    """Split the question into terms by greedy longest match. `entities` adds carrier and place names."""
    tokens, terms = _words(question), []
    while tokens:
        phrases = (
            " ".join(tokens[:length])
            for length in range(min(len(tokens), MAX_PHRASE_WORDS), 0, -1)
        )
        candidates = (
            _parse_term(phrase) or (entities or {}).get(phrase) for phrase in phrases
        )
        terms.append(next(filter(None, candidates), Term("unknown", None, tokens[0])))
        tokens = tokens[len(terms[-1].words.split()) :]
    return terms


def possible_names(question: str) -> set[str]:
    """Return candidate entity names: the n-grams that contain an out-of-vocabulary token."""
    tokens = _words(question)
    unknown_terms = {
        term.words for term in extract_terms(question) if term.kind == "unknown"
    }
    ngrams = (
        tokens[start : start + 1 + offset]
        for start in range(len(tokens))
        for offset in range(MAX_PHRASE_WORDS)
    )
    return {" ".join(ngram) for ngram in ngrams if unknown_terms.intersection(ngram)}


def extract_icao_codes(question: str) -> dict[str, Term]:
    """Extract uppercase ICAO codes (three characters for carriers, four for airports) unless the question is all caps."""
    codes = (
        [] if question.isupper() else re.findall(r"\b[A-Z][A-Z0-9]{2,3}\b", question)
    )
    code_types_by_length = {3: ("carrier", "icao_empresa"), 4: ("place", "icao")}
    classified_codes = ((code, *code_types_by_length[len(code)]) for code in codes)
    return {
        code.lower(): Term(kind, InFilter(column, (code,)), code.lower())
        for code, kind, column in classified_codes
    }


def _words(question: str) -> list[str]:
    # Replace "é" ("is") before stripping accents, or it would be read as "e" ("and").
    normalized = re.sub(r"\bé\b", "is", question.lower()).translate(
        str.maketrans(ACCENTED, UNACCENTED)
    )
    return re.findall(r"""\d+(?:[.,-]\d+)+|\w+|[^\w\s.!:'’"()/-]""", normalized)


def _parse_term(phrase: str) -> Term | None:
    for kind, patterns in TERMS.items():
        for meaning, pattern in patterns.items():
            if re.fullmatch(pattern, phrase):
                return Term(kind, meaning, phrase)
    if date_filter := parse_period(phrase):
        return Term("filter", date_filter, phrase)
    threshold_match = re.fullmatch(
        r"(?:at least|pelo menos|no minimo|(more than|over|mais de)) (\S+) (?:flights|voos)",
        phrase,
    )
    if threshold_match and (flight_count := _parse_number(threshold_match[2])):
        return Term("floor", flight_count + bool(threshold_match[1]), phrase)
    if number := _parse_number(phrase.removeprefix("top ")):
        return Term("length" if phrase.startswith("top ") else "number", number, phrase)
    return None


def _parse_number(token: str) -> int | None:
    if re.fullmatch(r"[0-9]{1,18}|[0-9]{1,3}([.,][0-9]{3}){1,5}", token):
        return int(re.sub("[.,]", "", token))
    return next(
        (
            number
            for number, spellings in enumerate(_NUMBER_WORDS, 2)
            if token in spellings.split("|")
        ),
        None,
    )

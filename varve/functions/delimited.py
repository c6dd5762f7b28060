"""Parsing of delimited lines, for files whose column order is only known from each file's header.

`from_csv` is unsuitable: it needs the field count up front, fails on lines with very many fields, and leaks
the remainder of a line into subsequent rows after a U+FFFF character.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting options. If `quoted` is false, double quotes are treated as literal characters."""

    separator: str = ";"
    quoted: bool = True

    def split(self, line: Column) -> Column:
        """Split the line into an array of untrimmed fields. Fields with malformed quoting are kept verbatim."""
        separator = re.escape(self.separator)
        if not self.quoted:
            return F.split(line, separator)

        def extract_fields(pattern: str) -> Column:
            return F.regexp_extract_all(
                F.concat(line, F.lit(self.separator)), F.lit(pattern + separator)
            )

        # Possessive quantifiers match fields of any length without recursion.
        raw_fields = extract_fields(f'("[^"]*+(?:""[^"]*+)*+"|[^{separator}]*+)')
        # Fast path: most lines have no escaped quotes, so the regex alone can strip the enclosing quotes.
        unquoted_fields = extract_fields(
            f'"?((?<=")[^"]*+(?="{separator})|(?<!")[^{separator}]*+)"?'
        )
        return F.when(line.contains('""'), F.transform(raw_fields, _unquote)).otherwise(
            unquoted_fields
        )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)

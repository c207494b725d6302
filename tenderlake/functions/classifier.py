"""Column expressions that classify tenders by their OKPD2 product codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    exists,
    get,
    substring,
    transform,
)

from tenderlake.vocabulary import IT_CODE_PREFIX

_CLASS_LENGTH = len("62.01")


def _first_code(codes: Column | str) -> Column:
    return get(array_compact(codes), 0)


def is_coded(codes: Column | str) -> Column:
    """Return whether the array contains at least one non-null code."""
    return _first_code(codes).isNotNull()


def is_it(codes: Column | str) -> Column:
    """Return whether any code is an IT services code. Never returns null."""
    return exists(codes, lambda code: code.startswith(IT_CODE_PREFIX)).eqNullSafe(True)


def product_class(codes: Column | str) -> Column:
    """Return the class of the first code, such as '62.01', or null if there are no codes."""
    return substring(_first_code(codes), 1, _CLASS_LENGTH)


def it_classes(codes: Column | str) -> Column:
    """Return the distinct classes of the IT codes."""
    it_codes = F.filter(codes, lambda code: code.startswith(IT_CODE_PREFIX))
    return array_distinct(
        transform(it_codes, lambda code: substring(code, 1, _CLASS_LENGTH))
    )

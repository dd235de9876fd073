"""SQL expressions for statistical tests of whether a string is random over an encoding's alphabet.

Each test returns a p-value: roughly uniform for random strings, and close to 0 for words, paths and patterns. The
string is never split into characters, so memory use stays low even for multi-megabyte blobs.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from haulcast.functions.expressions import array, text
from haulcast.llm.arrays import let

# Alphabets of common key encodings, smallest first, each ordered by symbol value.
ALPHABETS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64_url": ascii_uppercase + ascii_lowercase + digits + "-_",
}


def infer_encoding(token: str) -> str:
    """Return the smallest encoding that covers the token; null if none does or the token is a plain word or number."""
    when_clauses = (
        f"WHEN translate({token}, {text(alphabet)}, '') = '' THEN '{name}'"
        for name, alphabet in ALPHABETS.items()
    )
    return f"CASE WHEN {token} RLIKE '^(?:[0-9]*+|[A-Z]*+|[A-Z]?[a-z]*+)$' THEN NULL {' '.join(when_clauses)} END"


def randomness_p_values(token: str, encoding: str) -> str:
    """Return a struct of ``symbols``, ``classes``, ``runs`` and ``serial`` p-values for a token in the given encoding."""
    tests = {
        "symbols": _symbol_uniformity_test(),
        "classes": _class_uniformity_test(),
        "runs": _runs_test(),
        "serial": _serial(),
    }
    alphabet_entries = ", ".join(
        f"'{name}', {text(alphabet)}" for name, alphabet in ALPHABETS.items()
    )
    return let(
        f"struct({', '.join(f'{test} AS {name}' for name, test in tests.items())})",
        tested=token,
        alphabet=f"map({alphabet_entries})[{encoding}]",
        n="double(length(tested))",
        half="int(length(alphabet) div 2)",
        counts="transform(split(alphabet, ''), symbol -> n - length(replace(tested, symbol, '')))",
    )


def combined_p_value(token: str, encoding: str) -> str:
    """Combine the four tests' p-values using Tippett's (minimum p-value) method."""
    return let(
        "1 - pow(1 - least(p.symbols, p.classes, p.runs, p.serial), 4)",
        p=randomness_p_values(token, encoding),
    )


def _symbol_uniformity_test() -> str:
    """Build Pearson's chi-squared test that all symbols are equally likely.

    Short strings leave most cells empty, so the statistic is compared with a chi-squared distribution matched to its
    mean, variance and skewness at this length.
    """
    sum_of_squares = _array_sum("counts", "item * item")
    return let(
        _chi_squared_tail(
            "greatest(fitted + standard * sqrt(2 * fitted), 0)", "fitted"
        ),
        free="length(alphabet) - 1",
        standard=f"((free + 1) / n * {sum_of_squares} - n - free) / sqrt(2 * free * (1 - 1 / n))",
        fitted="free * (1 - 1 / n) / pow(1 + (free - 5) / (2 * n), 2)",
    )


def _class_uniformity_test() -> str:
    """Build a chi-squared test on character classes (uppercase, lowercase, other), which can reject even short strings."""

    def count_by_class(string_expr: str) -> str:
        return array(
            f"length(regexp_replace({string_expr}, '{exclude_pattern}', ''))"
            for exclude_pattern in ("[^A-Z]", "[^a-z]", "[A-Za-z]")
        )

    cell_lambda = (
        "(seen, room) -> struct(seen AS seen, n * room / length(alphabet) AS due)"
    )
    return let(
        _chi_squared_tail(
            _array_sum("cells", "pow(item.seen - item.due, 2) / item.due"),
            "(size(cells) - 1)",
        ),
        cells=f"filter(zip_with({count_by_class('tested')}, {count_by_class('alphabet')}, {cell_lambda}), cell -> cell.due > 0)",
    )


def _runs_test() -> str:
    """Build the Wald-Wolfowitz runs test on symbols from the lower versus the upper half of the alphabet."""
    return let(
        f"if(due <= 1, 0D, {_two_sided_p_value('(changes - due) / sqrt(due * (due - 1) / (n - 1))')})",
        sides="translate(tested, alphabet, concat(repeat('0', half), repeat('1', half)))",
        changes="n - length(replace(sides, '01', '')) / 2 - length(replace(sides, '10', '')) / 2",
        high="length(replace(sides, '0', ''))",
        due="2 * (n - high) * high / n",
    )


def _serial() -> str:
    """Build the circular lag-1 serial correlation test.

    Each symbol's value is its index within its half of the alphabet, which makes this independent of the runs test.
    """
    index_template = "((instr(alphabet, string(substring(ring, {}, 1))) - 1) % half)"
    sum_of_products = _array_sum(
        "sequence(1, int(n))",
        f"{index_template.format('item')} * {index_template.format('item + 1')}",
    )
    z_score = f"(({sum_of_products} - by_chance) / spread + 1 / (n - 1)) * (n - 1) / sqrt(n * (n - 3) / (n + 1))"
    sum_of_values, sum_of_squares = (
        _array_sum(
            f"transform(counts, (times, i) -> times * pow(i % half, {k}))", "item"
        )
        for k in (1, 2)
    )
    return let(
        f"if(spread <= 0, 0D, {_two_sided_p_value(z_score)})",
        ring="binary(concat(tested, left(tested, 1)))",
        by_chance=f"pow({sum_of_values}, 2) / n",
        spread=f"{sum_of_squares} - by_chance",
    )


def _array_sum(array_expr: str, term_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, item) -> total + {term_expr})"


def _chi_squared_tail(statistic: str, dof: str) -> str:
    """Approximate the chi-squared upper-tail probability with the Wilson-Hilferty cube-root transformation."""
    return _normal_tail(
        f"(cbrt({statistic} / {dof}) - 1 + 2 / (9 * {dof})) / sqrt(2 / (9 * {dof}))"
    )


def _two_sided_p_value(z_score: str) -> str:
    return f"least(2 * {_normal_tail(f'abs({z_score})')}, 1D)"


def _normal_tail(z_score: str) -> str:
    # Coefficients from Abramowitz and Stegun, formula 26.2.16; the maximum error is about 1e-5.
    tail = "exp(-z * z / 2) / sqrt(2 * pi()) * t * (0.4361836D - t * (0.1201676D - t * 0.9372980D))"
    return let(
        f"if(z < 0, 1 - {tail}, {tail})", z=z_score, t="1 / (1 + 0.33267D * abs(z))"
    )

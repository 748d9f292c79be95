"""SQL expressions for account codes: fund, location, program, function and object."""

from __future__ import annotations

LOCATION_WIDTH = 3
PROGRAM_WIDTH = 4
ACCOUNT_CODES = ["u_fund", "u_location", "u_program", "u_function", "u_object"]

# Object codes 100 to 199 are pay and 200 to 299 are benefits. A null code matches neither predicate.
IS_COMPENSATION = "u_object BETWEEN 100 AND 299"
IS_PURCHASE = "(u_object < 100 OR u_object >= 300)"
COMPENSATION_KIND = "IF(u_object < 200, 'pay', 'benefit')"


def zero_pad(code: str, width: int) -> str:
    """Cast a code to a string and left-pad it with zeros. Unlike ``lpad``, this never truncates a longer code."""
    text = f"CAST({code} AS STRING)"
    return f"lpad({text}, greatest(length({text}), {width}), '0')"


def is_digits(text: str, quantifier: str = "+") -> str:
    """Check whether text contains only ASCII digits; the regex ``quantifier`` sets how many."""
    return rf"{text} RLIKE r'\A[0-9]{quantifier}\z'"


def parse_code_number(text: str) -> str:
    """Parse a code of one to nine digits as an integer; anything else yields null."""
    return f"IF({is_digits(text, '{1,9}')}, try_cast({text} AS INT), NULL)"


def parse_program_number(program: str = "u_program") -> str:
    """Parse an all-digit program code as an integer, ignoring zero padding; anything else yields null."""
    return f"IF({is_digits(program)}, try_cast({program} AS BIGINT), NULL)"


def starts_with(code: str, *prefixes: int | str) -> str:
    """Check whether a code's string form starts with any of the prefixes. Codes are hierarchical."""
    return (
        "("
        + " OR ".join(
            f"startswith(CAST({code} AS STRING), '{prefix}')" for prefix in prefixes
        )
        + ")"
    )


def is_account_number(account: str) -> str:
    """Check whether text has five or six segments: fund-location-[year-]program-function-object."""
    return f"(substring_index({account}, '-', 4) != {account} AND substring_index({account}, '-', 6) = {account})"


def parse_account_codes(account: str = "account_no") -> dict[str, str]:
    """Parse an account number into its five codes, keyed by column name; all are null for an unknown format.

    The last three segments are indexed from the end, which handles both formats.
    """

    def get_segment(position: int) -> str:
        through_segment = f"substring_index({account}, '-', {position})"
        segment_index = -1 if position > 0 else 1
        return f"IF({is_account_number(account)}, substring_index({through_segment}, '-', {segment_index}), NULL)"

    return {
        "u_fund": parse_code_number(get_segment(1)),
        "u_location": zero_pad(get_segment(2), LOCATION_WIDTH),
        "u_program": zero_pad(get_segment(-3), PROGRAM_WIDTH),
        "u_function": parse_code_number(get_segment(-2)),
        "u_object": parse_code_number(get_segment(-1)),
    }

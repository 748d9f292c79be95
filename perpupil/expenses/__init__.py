"""Stage 3: assign each transaction a spending category (a subcode such as F99) and aggregate by category."""

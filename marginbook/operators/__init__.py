"""DataFrame -> DataFrame operators: validation, ledgers, positions, loans, slices, reports."""

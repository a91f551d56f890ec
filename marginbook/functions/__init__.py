"""Column expressions shared by the ledgers: time parsing, money and labels."""

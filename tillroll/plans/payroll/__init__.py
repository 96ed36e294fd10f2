"""Bonus calculation by bonus code, and errors caused by parsing the codes as numbers."""

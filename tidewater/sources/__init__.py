"""Readers for tables, files, archives, SQL warehouses and web APIs."""

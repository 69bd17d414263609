"""Business reports built on the star schema and the supplier, freight and stock feeds."""

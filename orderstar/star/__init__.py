"""Build the star schema's dimension and fact tables from staged order rows."""

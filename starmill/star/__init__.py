"""Build the star schema's dimensions and sales fact table from staging data."""

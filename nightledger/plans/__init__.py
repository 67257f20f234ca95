"""Refresh pipeline: raw text (bronze) to typed tables (silver) to marts (gold) and the published data product."""

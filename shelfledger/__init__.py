"""Spark jobs for supplier rebates and supplier scorecards of a grocery retailer."""

"""Analytics on the fact tables: pricing results, loads, commodities and approximate aggregates."""

"""The rental star schema: four dimensions and a fact table, loaded, validated and published together."""

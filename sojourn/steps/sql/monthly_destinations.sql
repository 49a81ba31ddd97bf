SELECT DISTINCT destination FROM ${continuous_series}

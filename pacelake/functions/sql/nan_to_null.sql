-- Not isnan: DuckDB answers that from Parquet statistics, which leave NaN out.
CASE WHEN NOT contains($value::VARCHAR, 'nan') THEN $value END

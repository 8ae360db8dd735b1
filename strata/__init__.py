"""strata: a Spark-native medallion warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleaned and
standardised into a silver layer, and published as a gold star schema
(customer and product dimensions with gap-free surrogate keys and a sales
fact), with data-quality checks at every layer.  Every step is a DataFrame
transformation made of built-in Spark expressions, so Catalyst plans it and
whole-stage code generation runs it.
"""

__version__ = "0.1.0"

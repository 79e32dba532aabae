"""districtflow: district energy planning as Spark DataFrame jobs.

Building stock, hourly building loads, weather years, waste-heat surveys and
technology catalogues become demand profiles, renewable yields, heat-pump
efficiencies and capacities, annualised costs and model-ready scenario tables.
Every operator is a ``DataFrame -> DataFrame`` function on long tables keyed by
site and scenario, so one Spark job covers many districts and climate paths.
"""

__version__ = "0.1.0"

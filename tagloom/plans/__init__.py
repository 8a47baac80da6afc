"""End-to-end jobs built from the operators, and the catalogue of named
queries over a folder of input tables (:mod:`tagloom.plans.catalog`)."""

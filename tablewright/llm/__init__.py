"""Jobs that prepare text corpora for model training: filtering, de-duplication, decontamination,
tokenising, packing, sharding and vector search. Nothing else in the library imports this package."""

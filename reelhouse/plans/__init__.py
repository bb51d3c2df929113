"""Film-catalogue jobs composed from the generic operators."""

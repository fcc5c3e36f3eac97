"""Column functions (JVM-side expressions) and the HTML element kernel used by extraction."""

"""Read inputs with explicit schemas and write outputs so that interrupted jobs can safely rerun."""

"""The dataflow that wires the operators together, and the batch jobs that run it."""

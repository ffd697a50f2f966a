-- The exact mean of negative signals to 2 decimals, halves away from zero, in integer arithmetic.
-(((-sum(signal_strength::DECIMAL(12, 9)) * 1000000000)::HUGEINT + 5000000 * count(*))
    // (10000000 * count(*))) / 100

-- The list [level, error] after smoothing the list $1 step by step under the weight alpha.
list_reduce(
    [[y, 0e0] FOR y IN $1],
    lambda state, step: [alpha * step[1] + (1 - alpha) * state[1], state[2] + (step[1] - state[1]) ** 2]
)
